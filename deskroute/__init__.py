"""deskroute: a Spark-native service desk.

Registers product and support requests, measures every agent's workload,
assigns requests to the least-loaded agents under a configurable cap, works
through the backlog oldest first, and reports on the flow, in batch and with
Structured Streaming.
"""

__version__ = "0.1.0"
