"""Jobs that exchange data with the tracker's web API and relational database."""
