"""Census and country directory pipeline, from landed files to the population dashboard."""
