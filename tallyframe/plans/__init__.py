"""End-to-end jobs. Each takes a session and a folder of Parquet tables
(``<data_dir>/<table>.parquet``) and returns the result as a DataFrame; jobs
with file outputs also write them, under ``out_dir`` or, by default, a folder
named after the job below the shared checkpoint location."""
