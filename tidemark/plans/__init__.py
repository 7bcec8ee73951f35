"""The eight scenarios, composed from the operators, and runners that execute them individually or in bulk."""
