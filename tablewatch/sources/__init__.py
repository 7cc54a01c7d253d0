"""Reading monitored tables by name, and the result, alert and summary stores."""
