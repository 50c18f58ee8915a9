"""Jobs and reports that attribute reminder calls to visits."""
