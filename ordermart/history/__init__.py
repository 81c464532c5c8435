"""Change tracking: merges, slowly changing dimensions and customer identity resolution."""
