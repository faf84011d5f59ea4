"""Distributed training and scoring of robust linear models of log counts."""
