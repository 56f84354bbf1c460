"""Transit-time estimates between hospital departments, computed on Spark from transport logs."""

from wardway.session import build_session
from wardway.settings import BY_ID, BY_NAME, Settings
from wardway.sources.tables import Inputs

__all__ = ["BY_ID", "BY_NAME", "Inputs", "Settings", "build_session"]
