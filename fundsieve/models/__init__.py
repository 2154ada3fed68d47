"""Models trained on analyst decisions and customer behaviour."""
