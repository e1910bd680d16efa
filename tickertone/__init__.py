"""An Apache Spark pipeline that builds daily coin price, news and forum sentiment facts from stored responses."""

__version__ = "0.1.0"
