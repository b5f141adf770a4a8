SELECT * FROM comparable_services
