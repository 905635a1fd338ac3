"""Australian public data: road crash victims, property listings and the population sheet."""
