"""Structured Streaming jobs over files that arrive in a data folder.

Each job stores its tables and checkpoints in its ``output`` folder. When restarted on the same folder, it processes
only new files, without losing or duplicating rows. No job sets a watermark, because a purchase may be booked or
redelivered months late and must still be counted exactly once.

A job loads the latest saved model at startup. Previously scored rows keep their cluster, and cluster IDs are not
stable across models, so use a new output folder after refitting the model.
"""
