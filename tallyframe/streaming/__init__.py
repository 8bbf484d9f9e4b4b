"""Aggregates kept current while new rows arrive, with Structured Streaming.

Each job reads new Parquet files of a table as a stream, keeps its progress in
a checkpoint folder and its result in a keyed table. Running a job again
resumes from the checkpoint: files already processed are not read again and
the result table continues from its last committed batch.
"""
