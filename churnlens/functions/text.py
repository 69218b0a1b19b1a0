"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the device exports put in front of model names, e.g. 'UIDeviceKindiPhone7'.
DEVICE_MARKER = "UIDeviceKind"


def clean_device(col) -> Column:
    """Remove every occurrence of the device marker; nothing else changes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(DEVICE_MARKER), F.lit(""))
