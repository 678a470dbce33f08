"""Machine learning models trained on quotes and bars."""
