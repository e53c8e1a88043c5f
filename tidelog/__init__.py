"""Incrementally sync, audit and report on analytical replicas of mutable tables."""

from tidelog.spec import TableSpec

__all__ = ["TableSpec"]
