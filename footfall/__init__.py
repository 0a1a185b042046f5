"""Product analytics on Spark: activity, funnels, retention and sessions over users, events and orders."""
