"""dockmart: bike-share snapshot loading, mart building and dashboard queries on Spark."""

__version__ = "0.1.0"
