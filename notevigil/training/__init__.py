"""Model training and evaluation on user-provided notes and a labelled corpus."""
