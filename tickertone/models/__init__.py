"""Models trained on warehouse data: headline sentiment and next-day price moves."""
