"""Batch jobs that read data, train and save results. Inputs and output paths are arguments."""
