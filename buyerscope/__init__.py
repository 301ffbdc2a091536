"""Customer segmentation on Spark: from raw purchases to segments, strategies and a star schema."""

from buyerscope.model import MODEL_FEATURES, Scaler, SegmentModel
from buyerscope.settings import Settings

__all__ = ["MODEL_FEATURES", "Scaler", "SegmentModel", "Settings"]
