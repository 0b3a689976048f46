"""Spark jobs that load, maintain and analyse the posts of a question-and-answer forum."""

from askmill.session import build_session
from askmill.sources.forum import Forum, Source

__all__ = ["Forum", "Source", "build_session"]
