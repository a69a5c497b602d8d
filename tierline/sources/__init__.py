"""Reading and typing the ERP exports and stored profile documents."""
