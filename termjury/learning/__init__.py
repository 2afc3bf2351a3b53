"""Models trained on stored votes, expert decisions and set memberships."""
