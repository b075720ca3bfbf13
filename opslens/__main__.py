from opslens.jobs import main

main()
