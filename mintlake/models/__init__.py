"""ML jobs on the stored tables: pricing, risk, segmentation, demand and recommendations."""
