"""Restaurant orders: sales reports, order sizes, spend segmentation and market basket analysis."""
