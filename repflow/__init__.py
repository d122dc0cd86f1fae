"""repflow: Spark jobs for an exercise tracker.

Sensor captures are cleaned, resampled and cut into sliding windows; a
classifier scores the windows and two detectors count repetitions. The social
tables feed leaderboards, streaks, profiles and friend views; the request log
is validated and applied in bulk; device telemetry runs through keyed state
machines in batch and in Structured Streaming.

Modules:
  sources     typed readers and writers (capture files, tables, line logs)
  functions   column expressions shared by the jobs (trimming, numbers, time)
  operators   DataFrame -> DataFrame building blocks
  plans       whole jobs that read a table folder and return a DataFrame
  streaming   Structured Streaming forms of the keyed jobs
"""

from repflow.session import get_session, workspace_path

__all__ = ["get_session", "workspace_path"]
