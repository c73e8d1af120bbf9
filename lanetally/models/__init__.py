"""The arithmetic of the sequence models: small NumPy routines that tasks apply to batches of windows."""
