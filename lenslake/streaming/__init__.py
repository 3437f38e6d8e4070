"""Streaming jobs with an `availableNow` trigger: each call processes new data since its checkpoint, then stops."""
