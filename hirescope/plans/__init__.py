"""Publishing jobs, runnable reports and their reference SQL."""
