"""DataFrame operators shared by the jobs. None collects an unbounded group into a single task."""
