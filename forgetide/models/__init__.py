"""Models trained on the event feed."""
