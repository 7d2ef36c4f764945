"""servoscope: servo telemetry analytics on Spark DataFrames and Structured Streaming.

Raw reading records of the four servo topics are decoded into typed
readings, rolled up per sensor and UTC minute, aligned across the four
positions of each vehicle, and compared pairwise. The same operators serve
batch jobs (``servoscope.plans``) and streaming jobs (``servoscope.streaming``).
"""

__version__ = "0.1.0"
