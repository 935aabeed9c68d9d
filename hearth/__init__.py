"""hearth: Spark jobs for home-sensor telemetry.

A mixed feed of JSON device messages is unwrapped, routed and decoded into room
temperature readings and electricity-meter readings; meter readings are rolled up
into 10-minute power windows. The same DataFrame operators serve batch jobs and
Structured Streaming queries.
"""

__version__ = "0.1.0"
