"""Reports, monitoring metrics and models for loyalty visits."""
