"""The retail pipeline: staging, dimensions, fact, marts, QA and refreshes."""
