"""Streaming jobs that incrementally update stored tables from the event log.

Data can arrive weeks late and must still be processed, so no job uses a watermark. Results are
independent of batch boundaries, arrival order and duplicate rows. A job restarted with the same
``output_dir`` resumes where it stopped.
"""
