"""DataFrame -> DataFrame operators that make up the prepayment jobs."""
