"""Isolation forest, local outlier factor and one-class SVM, fitted and scored on Spark over whole tables."""
