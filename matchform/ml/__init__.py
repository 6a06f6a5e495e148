"""Spark ML stages for the library's preprocessing and models, which can be saved in a pipeline with any other stage."""
