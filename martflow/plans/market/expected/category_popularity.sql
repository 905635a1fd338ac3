FROM categories
