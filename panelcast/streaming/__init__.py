"""Streaming jobs that update tables incrementally as files arrive in the data folder.

Each job stores its checkpoint in ``out_dir``. When restarted with the same folder, it resumes from
the checkpoint without losing or duplicating rows. No job sets a watermark, because late-arriving
reports must never be dropped.
"""
