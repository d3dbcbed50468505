"""Building blocks that produce exact results and balanced partitions under heavy key skew."""
