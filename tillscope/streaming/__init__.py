"""Streaming jobs that update metrics as Parquet files arrive in a table's folder.

Records can arrive years late and must still be counted, so no stream uses a watermark. Results are
independent of arrival order, batch sizes and restarts. Rerunning a stream with the same output
folder resumes it.
"""
