"""Road-traffic and control-room text analytics on Spark tables and streams."""

__version__ = "0.1.0"
