"""Decision-support models for clerks and planners, trained on rows before a cutoff and evaluated on later rows."""
