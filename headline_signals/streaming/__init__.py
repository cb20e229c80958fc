"""Streaming jobs that incrementally maintain the batch results as new input files arrive.

Headlines can arrive months late and closes can be restated weeks later, so no job drops late data and state must
cover the full history. Most jobs keep state in Parquet tables on shared storage, where old dates add no processing
cost, and each micro-batch recomputes only the affected rows. Results do not depend on arrival order, batch
boundaries or restarts. Each job needs its own ``out_dir``, from which it resumes.
"""
