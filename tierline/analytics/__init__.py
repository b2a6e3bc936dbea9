"""Analyses, estimates and models for operating and auditing the bonus programme."""
