"""Graph analyses of restaurants linked by shared customers, dishes, licences and addresses."""
