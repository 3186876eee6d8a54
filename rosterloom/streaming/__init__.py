"""Streaming jobs that update tables incrementally while the crawl is running.

Rows may arrive days late and more than once, so by default no stream here has a watermark. Each
``start_*`` function starts a streaming query and returns it. The corresponding ``stream_*`` job
processes all available files, stops, and returns the stored table. Rerunning it with the same
``out_dir`` resumes from its checkpoint.
"""
