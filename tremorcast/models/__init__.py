"""The risk model, its variants and model selection."""
