"""Report plans: interchange-file rendering, whole-stage exports and the job entry points."""
