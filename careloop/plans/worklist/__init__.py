"""Jobs that identify overdue patients and maintain the working list for reminder calls."""
