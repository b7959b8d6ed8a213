"""The logistic prepayment model: design matrix, split, scaling, fit and scoring.

Only model-sized values ever reach the driver: category levels, the split
cutoff, per-column moments, class counts, one Hessian per step and coefficients.
The fit keeps the numeric features and one small code per category; the dummies
exist only as sums by code.  Scoring is a logistic of a linear
column expression that runs inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.operators.blocks import column, matrix, packed, unpacked
from prepaylens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

INTERCEPT = "intercept"


# ---------------------------------------------------------------- categories


def category_levels(panel: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(column, level, dummy, is_reference) for every non-NULL level.

    The reference level of a column is its smallest level in code-point order;
    it gets no dummy.  Levels are de-duplicated with partial aggregation, so the
    window that marks the reference sees one row per level only.
    """
    cols = [c for c in columns if c in panel.columns]
    stacked = panel.select(*cols).distinct().select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in cols])).alias("s")
    ).select("s.column", "s.level")
    levels = stacked.where(F.col("level").isNotNull()).distinct()
    per_column = Window.partitionBy("column")
    return levels.select(
        "column",
        "level",
        F.concat_ws("_", "column", "level").alias("dummy"),
        (F.col("level") == F.min("level").over(per_column)).alias("is_reference"),
    )


def dummy_levels(panel: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> dict[str, list[str]]:
    """Non-reference levels per categorical column, sorted (collected: a few dozen values)."""
    rows = category_levels(panel, columns).where(~F.col("is_reference")).collect()
    out: dict[str, list[str]] = {c: [] for c in columns if c in panel.columns}
    for r in rows:
        out[r["column"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def design_columns(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """Design-matrix columns: the numeric features, then one dummy per level."""
    return numeric_columns() + dummy_columns(levels)


def numeric_columns() -> list[tuple[str, Column]]:
    return [(c, F.col(c).cast("double")) for c in NUMERIC_FEATURES]


def dummy_columns(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """A 0/1 column per level; a NULL category gives zeros in all of its dummies."""
    return [
        (f"{c}_{lvl}", F.when(F.col(c) == lvl, 1.0).otherwise(0.0)) for c, lvls in levels.items() for lvl in lvls
    ]


def design_column(name: str) -> Column:
    """Expression for one design column named as a numeric feature or ``<cat>_<level>``."""
    category, level = split_dummy(name)
    return F.when(F.col(category) == level, 1.0).otherwise(0.0) if category else F.col(name).cast("double")


def split_dummy(name: str) -> tuple[str | None, str | None]:
    """Category and level of a dummy's name, (None, None) for a numeric feature."""
    if name in NUMERIC_FEATURES:
        return None, None
    for c in CATEGORICAL_FEATURES:
        prefix = c + "_"
        if name.startswith(prefix):
            return c, name[len(prefix):]
    raise ValueError(f"unknown design column {name!r}")


# ---------------------------------------------------------------- split


def month_of(panel_date: str = "act_period_dt") -> Column:
    d = F.col(panel_date)
    return F.year(d) * 12 + F.month(d) - 1


def split_cutoff(panel: DataFrame, q: float = 0.8) -> float | None:
    """The q quantile of panel reporting months (linear interpolation), as a month index."""
    months = panel.groupBy("act_period_dt").agg(F.count(F.lit(1)).alias("n_rows"))
    row = months.agg(F.percentile(month_of(), F.lit(q), F.col("n_rows"))).first()
    return None if row[0] is None else float(row[0])


def with_split(panel: DataFrame, q: float = 0.8) -> DataFrame:
    """Add ``is_train``: rows at or before the cutoff month train, the rest test.

    Whole months stay on one side, so the test side can be empty.
    """
    cut = split_cutoff(panel, q)
    if cut is None:
        return panel.withColumn("is_train", F.lit(False))
    year, month = divmod(math.floor(cut) + 1, 12)
    # A plain date comparison, so that filters on the flag reach the Parquet scan.
    return panel.withColumn("is_train", F.col("act_period_dt") < F.lit(date(year, month + 1, 1)))


def split_summary(panel: DataFrame, q: float = 0.8) -> DataFrame:
    """Two rows, train and test: rows, events and the latest reporting month."""
    df = with_split(panel, q)
    agg = df.agg(
        *[
            e
            for name, cond in (("train", F.col("is_train")), ("test", ~F.col("is_train")))
            for e in (
                F.count_if(cond).alias(f"{name}_n"),
                F.coalesce(F.sum(F.when(cond, F.col("y_next"))), F.lit(0)).alias(f"{name}_e"),
                F.max(F.when(cond, F.col("act_period_dt"))).alias(f"{name}_m"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("split"),
                F.col(f"{name}_n").cast("long").alias("n_rows"),
                F.col(f"{name}_e").cast("long").alias("n_events"),
                F.col(f"{name}_m").alias("last_month"),
            )
            for name in ("train", "test")
        ]
    )
    return agg.select(F.inline(rows))


# ---------------------------------------------------------------- scaling


def train_moments(train: DataFrame, columns: list[tuple[str, Column]]) -> DataFrame:
    """Mean and population standard deviation of each design column on ``train``.

    ``scale`` is the deviation used to standardise, 1 where the deviation is 0.
    The columns are assembled into one vector and summarised by MLlib's
    ``Summarizer`` (a single tree aggregate); the population variance is the
    sample variance times (n - 1) / n.  Returned long, one row per column.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Summarizer

    names = [name for name, _ in columns]
    if not names:
        return train.sparkSession.createDataFrame([], "feature string, mean double, sd double, scale double")
    design = train.select(*[expr.cast("double").alias(f"x{i}") for i, (_, expr) in enumerate(columns)])
    vec = VectorAssembler(inputCols=[f"x{i}" for i in range(len(names))], outputCol="v", handleInvalid="keep")
    summary = vec.transform(design).select(Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s"))
    one = summary.select(
        F.col("s.count").alias("n"),
        vector_to_array(F.col("s.mean")).alias("mean"),
        vector_to_array(F.col("s.variance")).alias("var"),
    )
    pop_sd = F.sqrt(F.col("var")[F.col("i")] * (F.col("n") - 1) / F.col("n"))
    rows = one.select("n", "mean", "var", F.posexplode(F.array(*[F.lit(n) for n in names])).alias("i", "feature"))
    return rows.select(
        "feature",
        F.when(F.col("n") > 0, F.col("mean")[F.col("i")]).alias("mean"),
        F.when(F.col("n") > 0, pop_sd).alias("sd"),
        F.when((F.col("n") > 0) & (pop_sd > 0), pop_sd).otherwise(F.lit(1.0)).alias("scale"),
    )


def class_weights(train: DataFrame, label: str = "y_next") -> DataFrame:
    """Balanced class weights ``n / (2 n_class)`` per label value."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = Window.partitionBy(F.lit(1))
    n_classes = F.count(F.lit(1)).over(total)
    return counts.select(
        label,
        "n_rows",
        (F.sum("n_rows").over(total) / (n_classes * F.col("n_rows"))).alias("weight"),
    )


# ---------------------------------------------------------------- scoring


@dataclass(frozen=True)
class LinearScorer:
    """A logistic scorer on standardised design columns.

    ``terms`` holds (design column, weight, center, scale); the score is
    ``1 / (1 + exp(-(intercept + sum(weight * (x - center) / scale))))``.
    """

    intercept: float
    terms: tuple[tuple[str, float, float, float], ...]

    def linear(self) -> Column:
        """The sum of all terms; the dummies of a category are one lookup of its level."""
        z, constant = None, self.intercept
        by_level: dict[str, dict[str, float]] = {}
        for name, w, c, s in self.terms:
            category, level = split_dummy(name)
            if category:
                constant -= w * c / s
                found = by_level.setdefault(category, {})
                found[level] = found.get(level, 0.0) + w / s
            else:
                term = F.lit(w) * ((design_column(name) - F.lit(c)) / F.lit(s))
                z = term if z is None else z + term
        z = F.lit(constant) if z is None else z + F.lit(constant)
        for category, levels in by_level.items():
            lookup = F.create_map(*[F.lit(v) for pair in levels.items() for v in pair])
            z = z + F.coalesce(F.try_element_at(lookup, F.col(category)), F.lit(0.0))
        return z

    def score(self) -> Column:
        return 1.0 / (1.0 + F.exp(-self.linear()))

    def shifted(self, delta: float) -> LinearScorer:
        return LinearScorer(self.intercept + delta, self.terms)

    def table(self, spark) -> DataFrame:
        rows = [(INTERCEPT, self.intercept, 0.0, 1.0)] + [(n, w, c, s) for n, w, c, s in self.terms]
        return spark.createDataFrame(rows, "feature string, weight double, center double, scale double")


def scorer_from_table(weights: DataFrame) -> LinearScorer:
    """Read a (feature, weight, center, scale) table; the ``intercept`` row is the bias."""
    rows = weights.collect()
    intercept = sum(float(r["weight"]) for r in rows if r["feature"] == INTERCEPT)
    terms = tuple(
        (r["feature"], float(r["weight"]), float(r["center"]), float(r["scale"]))
        for r in sorted((r for r in rows if r["feature"] != INTERCEPT), key=lambda r: r["feature"])
    )
    return LinearScorer(intercept, terms)


def score_rows(df: DataFrame, scorer: LinearScorer, name: str = "smm_pred") -> DataFrame:
    return df.withColumn(name, scorer.score())


def rank_weights(weights: DataFrame, k: int | None = None, weight: str = "weight") -> DataFrame:
    """Weights ranked by magnitude (ties by feature), intercept left out; top ``k`` if given."""
    ranked = weights.where(F.col("feature") != INTERCEPT).select(
        F.row_number().over(Window.orderBy(F.abs(weight).desc(), F.col("feature").asc())).alias("rank"),
        "feature",
        weight,
    )
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


# ---------------------------------------------------------------- fitting


@dataclass(frozen=True)
class FitResult:
    scorer: LinearScorer
    n_train: int
    n_pos: int
    n_neg: int
    iterations: int

    @property
    def prior_shift(self) -> float:
        """ln(n_pos / n_neg): moves balanced scores back to the observed base rate."""
        if self.n_pos == 0 or self.n_neg == 0:
            return 0.0
        return math.log(self.n_pos / self.n_neg)


def _balanced_counts(train: DataFrame, label: str) -> tuple[int, int]:
    counts = {
        int(r[label]): int(r["n_rows"])
        for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows")).collect()
    }
    return counts.get(1, 0), counts.get(0, 0)


def _standardised(train: DataFrame, columns: list[tuple[str, Column]], moments: dict, label: str,
                  w_pos: float, w_neg: float) -> DataFrame:
    std_cols = [
        ((expr - F.lit(moments[name]["mean"] or 0.0)) / F.lit(moments[name]["scale"])).alias(f"x{i}")
        for i, (name, expr) in enumerate(columns)
    ]
    return train.select(
        *std_cols,
        F.col(label).cast("double").alias("label"),
        F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)).alias("w"),
    )


def design_codes(
    train: DataFrame, columns: list[tuple[str, Column]], levels: dict[str, list[str]], label: str, *others: Column
) -> DataFrame:
    """Numeric design columns x0.., one code per category c0.., the label and ``others``.

    A code is the 1-based place of the row's level among ``levels``, 0 for the
    reference level, unknown levels and NULL.
    """
    codes = [
        F.coalesce(F.array_position(F.array(*[F.lit(lvl) for lvl in lvls]), F.col(c)), F.lit(0)) if lvls else F.lit(0)
        for c, lvls in levels.items()
    ]
    return train.select(
        *[expr.cast("double").alias(f"x{i}") for i, (_, expr) in enumerate(columns)],
        *[code.cast("short").alias(f"c{i}") for i, code in enumerate(codes)],
        F.col(label).cast("double").alias("label"),
        *others,
    )


def design_sums(batch, m: int, sizes: list[int]):
    """Row count, means and squared deviations of the design columns and the label in a block of :func:`design_codes`."""
    import numpy as np

    n = batch.num_rows
    x = matrix(batch, [*[f"x{i}" for i in range(m)], "label"])
    first = x[:, :1]  # measured from here, a constant column deviates by exactly 0
    shift = (x - first).mean(axis=1, keepdims=True)
    mean, dev = (first + shift)[:, 0], ((x - first - shift) ** 2).sum(axis=1)
    share = [np.bincount(column(batch, f"c{i}", int), minlength=size + 1)[1:] / n for i, size in enumerate(sizes)]
    share = np.concatenate([np.zeros(0), *share])
    return n, np.insert(mean, m, share), np.insert(dev, m, n * share * (1.0 - share))


def merge_sums(a, b):
    """Row count, means and squared deviations of two sets of rows taken together."""
    (n, mean, dev), (n_b, mean_b, dev_b) = a, b
    delta, total = mean_b - mean, n + n_b
    return total, mean + delta * n_b / total, dev + dev_b + delta**2 * n * n_b / total


def raw_design(pdf, m: int, sizes: list[int]):
    """A batch of :func:`design_codes` rows as a matrix: numeric columns, then the dummies of all codes."""
    import numpy as np

    dummies = [pdf[f"c{i}"].to_numpy()[:, None] == np.arange(1, size + 1) for i, size in enumerate(sizes)]
    return np.hstack([pdf[[f"x{i}" for i in range(m)]].to_numpy(dtype=float), *dummies])


def with_ones(raw, center, scale):
    """Standardised columns and a last column of ones for the intercept."""
    import numpy as np

    return np.hstack([(raw - center) / scale, np.ones((len(raw), 1))])


def newton_terms(x, y, beta, w_pos: float, w_neg: float):
    """Gradient, Hessian and weighted log-loss of some rows at ``beta``, as one vector that can be summed."""
    import numpy as np

    s = np.where(y == 1.0, w_pos, w_neg)
    z = x @ beta
    mu = 1.0 / (1.0 + np.exp(-z))
    hess = (x * (s * mu * (1.0 - mu))[:, None]).T @ x
    # log(1 + e^z) - y z, computed stably.
    loss = np.sum(s * (np.logaddexp(0.0, z) - y * z))
    return np.concatenate([x.T @ (s * (mu - y)), hess.ravel(), [loss]])


def split_terms(terms, k: int):
    """A summed vector of :func:`newton_terms` for ``k`` coefficients, taken apart."""
    return terms[:k], terms[k:k + k * k].reshape(k, k), float(terms[-1])


def dummy_scaling(center, scale, m: int):
    """Matrix that turns (standardised numeric columns, plain dummies, 1) into fully standardised columns."""
    import numpy as np

    k = len(center) + 1
    t = np.eye(k)
    at = np.arange(m, k - 1)
    t[at, at] = 1.0 / scale[m:]
    t[-1, at] = -center[m:] / scale[m:]
    return t


def coded_terms(x, codes, sizes: list[int], y, beta, w_pos: float, w_neg: float):
    """:func:`newton_terms` for the rows of ``x`` as numeric columns, plain dummies of ``codes`` and an intercept.

    At most one dummy of a category is set in a row, so their sums are counts by code
    rather than products of matrices.
    """
    import numpy as np

    m, k = len(x), len(beta)
    ends = m + np.cumsum([0, *sizes])
    s = np.where(y == 1.0, w_pos, w_neg)
    z = beta[:m] @ x + beta[-1]
    for code, lo, hi in zip(codes, ends, ends[1:]):
        z += np.append(0.0, beta[lo:hi])[code]
    mu = 1.0 / (1.0 + np.exp(-z))
    residual, curve = s * (mu - y), s * mu * (1.0 - mu)
    curved = x * curve
    grad, hess = np.zeros(k), np.zeros((k, k))
    grad[:m], grad[-1] = x @ residual, residual.sum()
    hess[:m, :m] = curved @ x.T
    hess[-1, :m], hess[-1, -1] = curved.sum(axis=1), curve.sum()
    for i, (code, lo, hi) in enumerate(zip(codes, ends, ends[1:])):
        size = hi - lo + 1
        grad[lo:hi] = np.bincount(code, residual, size)[1:]
        for j, v in enumerate(curved):
            hess[lo:hi, j] = np.bincount(code, v, size)[1:]
        hess[-1, lo:hi] = np.bincount(code, curve, size)[1:]
        hess[np.arange(lo, hi), np.arange(lo, hi)] = hess[-1, lo:hi]
        for other, lo_b, hi_b in zip(codes[:i], ends, ends[1:]):
            width = hi_b - lo_b + 1
            both = np.bincount(code * width + other, curve, size * width).reshape(size, width)
            hess[lo:hi, lo_b:hi_b] = both[1:, 1:]
    hess = np.tril(hess) + np.tril(hess, -1).T
    # log(1 + e^z) - y z, computed stably.
    loss = np.sum(s * (np.logaddexp(0.0, z) - y * z))
    return np.concatenate([grad, hess.ravel(), [loss]])


def _newton_pass(blocks, beta, m: int, sizes: list[int], center, scale, w_pos: float, w_neg: float):
    """One distributed pass: gradient, Hessian and weighted log-loss at ``beta``.

    Each task reduces its blocks to one vector with NumPy; the vectors are summed
    as a tree, so the driver receives a few of (p+1)(p+2)+1 numbers.
    """
    import numpy as np

    scaling, k = dummy_scaling(center, scale, m), len(beta)
    plain = scaling @ beta
    names, low, width = [f"x{i}" for i in range(m)], center[:m, None], scale[:m, None]

    def partials(found):
        total = np.zeros(k + k * k + 1)
        for batch in unpacked(found):
            codes = [column(batch, f"c{i}", int) for i in range(len(sizes))]
            x = (matrix(batch, names) - low) / width
            total += coded_terms(x, codes, sizes, column(batch, "label"), plain, w_pos, w_neg)
        yield total

    g, h, loss = split_terms(blocks.mapPartitions(partials).treeReduce(np.add), k)
    return scaling.T @ g, scaling.T @ h @ scaling, loss


def newton_steps(k: int, total_weight: float, c: float, max_iter: int, tol: float):
    """Newton's method for one fit of ``k`` coefficients, the last an unpenalised intercept.

    A generator: it yields coefficients, is sent their summed (gradient, Hessian,
    loss), and returns (coefficients, steps) once a step is below ``tol``.  So the
    caller decides how the sums are made, and may serve several fits in one pass.
    """
    import numpy as np

    pen = np.full(k, 1.0 / (c * total_weight))
    pen[-1] = 0.0
    beta = np.zeros(k)
    prev_obj, prev_beta, step = None, None, None
    for iterations in range(1, max_iter + 1):
        g, h, loss = yield beta
        obj = loss / total_weight + 0.5 * float(np.sum(pen * beta * beta))
        if prev_obj is not None and obj > prev_obj + 1e-12 * abs(prev_obj):
            step = step / 2.0
            beta = prev_beta - step
            if np.abs(step).max() < tol:
                return prev_beta, iterations
            continue
        step = np.linalg.solve(h / total_weight + np.diag(pen), g / total_weight + pen * beta)
        prev_obj, prev_beta = obj, beta
        beta = beta - step
        if np.abs(step).max() < tol:
            return beta, iterations
    raise RuntimeError(f"the fit did not converge to {tol} within {max_iter} steps")


def fit_logit_newton(
    train: DataFrame,
    columns: list[tuple[str, Column]],
    c: float = 1.0,
    max_iter: int = 50,
    tol: float = 1e-8,
    balanced: bool = True,
    label: str = "y_next",
    levels: dict[str, list[str]] | None = None,
) -> FitResult:
    """Class-balanced L2 logistic regression by Newton's method, one pass per step.

    Minimises ``(1 / S) sum_i s_i logloss_i + |w|^2 / (2 C S)`` with ``S = sum(s)``
    and an unpenalised intercept: the same optimum as ``0.5 |w|^2 + C sum s_i
    logloss_i``.  The design is kept once as compressed blocks; one pass over them
    gives the standardising moments and class counts, then each Newton step is
    one pass more.  With a few dozen columns the Hessian is tiny and
    about ten steps converge; a step that raises the objective is halved.
    """
    import numpy as np
    from pyspark import StorageLevel

    levels = levels or {}
    m, sizes = len(columns), [len(lvls) for lvls in levels.values()]
    names = [name for name, _ in columns] + [f"{cat}_{lvl}" for cat, lvls in levels.items() for lvl in lvls]
    p = len(names)
    data = packed(design_codes(train, columns, levels, label)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nothing = 0, np.zeros(p + 1), np.zeros(p + 1)
        parts = data.mapPartitions(lambda found: [reduce(merge_sums, (design_sums(b, m, sizes) for b in unpacked(found)), nothing)])
        n, mean, dev = parts.filter(lambda part: part[0]).fold(nothing, lambda a, b: merge_sums(a, b) if a[0] + b[0] else a)
        center, sd = mean[:p], np.sqrt(dev[:p] / max(n, 1))
        n_pos = int(round(mean[p] * n))
        n_neg = n - n_pos
        if n_pos == 0 or n_neg == 0:
            raise ValueError("the training split needs both classes to fit a logistic model")
        scale = np.where(sd > 0, sd, 1.0)
        w_pos, w_neg = (n / (2.0 * n_pos), n / (2.0 * n_neg)) if balanced else (1.0, 1.0)
        steps = newton_steps(p + 1, w_pos * n_pos + w_neg * n_neg, c, max_iter, tol)
        beta = next(steps)
        while True:
            try:
                beta = steps.send(_newton_pass(data, beta, m, sizes, center, scale, w_pos, w_neg))
            except StopIteration as done:
                beta, iterations = done.value
                break
    finally:
        data.unpersist()
    terms = tuple(
        (name, float(wt), float(mean), float(sc)) for name, wt, mean, sc in zip(names, beta[:p], center, scale)
    )
    return FitResult(LinearScorer(float(beta[-1]), terms), n, n_pos, n_neg, iterations)


def fit_logit(
    train: DataFrame,
    columns: list[tuple[str, Column]],
    c: float = 1.0,
    max_iter: int | None = None,
    tol: float | None = None,
    balanced: bool = True,
    label: str = "y_next",
    solver: str = "newton",
    levels: dict[str, list[str]] | None = None,
) -> FitResult:
    """Class-balanced L2 logistic regression on standardised design columns.

    The design is ``columns`` followed by a dummy for each of the ``levels`` of
    each category.  Minimises ``0.5 |w|^2 + C * sum_i s_i * logloss_i`` (unpenalised intercept),
    with ``s_i = n / (2 n_class)`` when ``balanced``.  ``solver="newton"`` uses
    :func:`fit_logit_newton`; ``solver="lbfgs"`` uses MLlib, which minimises the
    weight-normalised loss plus ``regParam / 2 |w|^2``: dividing the objective by
    ``C * sum(s)`` makes the two identical with ``regParam = 1 / (C * sum(s))``.
    Standardisation is done here with population moments, so MLlib's own is off.
    ``max_iter`` and ``tol`` default to 50 steps and 1e-8 for Newton's method, and
    to 500 and 1e-6 for L-BFGS.
    """
    if solver == "newton":
        return fit_logit_newton(train, columns, c, max_iter or 50, tol or 1e-8, balanced, label, levels)
    columns = columns + dummy_columns(levels or {})
    max_iter, tol = max_iter or 500, tol or 1e-6
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    moments = {r["feature"]: r for r in train_moments(train, columns).collect()}
    n_pos, n_neg = _balanced_counts(train, label)
    n = n_pos + n_neg
    if n_pos == 0 or n_neg == 0:
        raise ValueError("the training split needs both classes to fit a logistic model")
    w_pos, w_neg = (n / (2.0 * n_pos), n / (2.0 * n_neg)) if balanced else (1.0, 1.0)
    total_weight = w_pos * n_pos + w_neg * n_neg
    data = _standardised(train, columns, moments, label, w_pos, w_neg)
    assembled = VectorAssembler(inputCols=[f"x{i}" for i in range(len(columns))], outputCol="features").transform(data)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="w",
        regParam=1.0 / (c * total_weight),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(assembled)
    coefs = model.coefficients.toArray().tolist()
    terms = tuple(
        (name, float(w), float(moments[name]["mean"] or 0.0), float(moments[name]["scale"]))
        for (name, _), w in zip(columns, coefs)
    )
    iterations = model.summary.totalIterations if model.hasSummary else -1
    return FitResult(LinearScorer(float(model.intercept), terms), n, n_pos, n_neg, iterations)
