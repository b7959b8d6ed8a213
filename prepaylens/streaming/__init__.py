"""Structured Streaming jobs over a tape that arrives file by file.

Every job keeps its progress in a checkpoint folder and writes its results
either through the exactly-once file sink or, in ``foreachBatch``, to folders
named by batch id that are overwritten on replay, so a restart after a failure
neither loses nor repeats input.
"""
