"""Factory analytics: machine master data in the lake joined with fact tables in the warehouse."""
