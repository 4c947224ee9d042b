"""Credit report XML files: validation, documents, flat tables and portfolio reports."""
