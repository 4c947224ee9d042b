"""DVD rentals: posting returns and losses, and allocating new discs to members from shared stock."""
