"""Extract, relate and code drugs and adverse drug events in clinical notes with Spark."""

from notevigil.plans.analyser import Analyser
from notevigil.session import session_builder
from notevigil.sources.model_store import ModelStore
from notevigil.sources.tables import DataFolder

__all__ = ["Analyser", "DataFolder", "ModelStore", "session_builder"]
