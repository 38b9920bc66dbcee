"""Advanced analytics: sketch-based estimates, market basket analysis and ML models."""
