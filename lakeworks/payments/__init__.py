"""Pipelines that process bank file and gateway payments through the bronze (raw), silver (cleaned) and gold layers."""
