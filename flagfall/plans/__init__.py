"""Jobs that build and maintain the tables in the raw, staging and final layers."""
