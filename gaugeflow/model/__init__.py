"""Classifier training, persistence, selection and scoring."""
