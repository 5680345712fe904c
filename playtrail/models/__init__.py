"""Machine learning jobs: recommendations, predictions, clustering and anomaly detection."""
