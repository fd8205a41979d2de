"""Games: store details, player readings and the fetch log, with their models and analytics."""
