"""Keep the behaviour features current while the interaction log streams in."""

from loyalty.streaming.features import FeatureStream

__all__ = ["FeatureStream"]
